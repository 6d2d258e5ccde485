{{monthly_history}}
