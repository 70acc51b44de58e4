-- uses: employee_master
SELECT canonical_email, display_name, department, ad_ou, entra_enabled, license_count
FROM employee_master WHERE laptop_asset_tag IS NULL AND entra_enabled IS NOT FALSE
