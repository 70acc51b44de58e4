-- uses: license_by_department
WITH grid AS (
    SELECT department,
        unnest((SELECT list(DISTINCT friendly_name) FROM license_by_department)) AS product
    FROM (SELECT DISTINCT department FROM license_by_department)
)
SELECT g.department,
    list({friendly_name: product, user_count: coalesce(user_count, 0)} ORDER BY product NULLS LAST)
        AS products,
    sum(user_count)::BIGINT AS total
FROM grid g LEFT JOIN license_by_department l
    ON l.department = g.department AND l.friendly_name IS NOT DISTINCT FROM product
GROUP BY ALL
