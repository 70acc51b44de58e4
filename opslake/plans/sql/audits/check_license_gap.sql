-- uses: employee_master
SELECT sam_account, display_name, canonical_email, department
FROM employee_master WHERE ad_enabled AND license_count = 0
