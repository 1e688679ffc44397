SELECT sales_reps.*, coalesce(termination_date, data_through) - hire_date AS tenure_days
FROM sales_reps, export_info
