-- What publish_directory returns, except for the text of the messages.
-- uses: domain_entries
SELECT topic, dn, exported_at,
    coalesce(CASE class WHEN 'user' THEN sam_account_name[1] WHEN 'organizationalUnit' THEN dn
        ELSE cn[1] END, '') AS msg_key
FROM domain_entries
JOIN (VALUES ('user', 'ad.users.raw'), ('group', 'ad.groups.raw'),
    ('computer', 'ad.computers.raw'), ('organizationalUnit', 'ad.ous.raw')) topics(class, topic)
    ON list_contains(object_class, class)
