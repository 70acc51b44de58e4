-- uses: orphan_roles, role_count_histogram
SELECT (SELECT count(*) FROM orphan_roles) AS orphan_role_count,
    coalesce(sum(user_count), 0)::BIGINT AS over_privileged_users
FROM role_count_histogram WHERE role_count > 5
