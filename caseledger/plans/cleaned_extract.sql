WITH uncleaned AS ({{monthly_history}}) {{cleaned_history}}
