-- uses: employee_master
SELECT department, count(*) AS headcount FROM employee_master WHERE ad_enabled GROUP BY ALL
