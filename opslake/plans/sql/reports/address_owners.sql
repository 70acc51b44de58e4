-- The department that each employee address belongs to.
-- uses: employee_master
SELECT canonical_email AS address, first(department ORDER BY sam_account) AS department
FROM employee_master WHERE canonical_email IS NOT NULL GROUP BY ALL
