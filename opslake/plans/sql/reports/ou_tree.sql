-- uses: sync_directory_ous
SELECT depth, path, ou_name, description, distinguished_name FROM sync_directory_ous
