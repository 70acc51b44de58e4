-- uses: users_no_laptop
SELECT * FROM users_no_laptop WHERE entra_enabled
