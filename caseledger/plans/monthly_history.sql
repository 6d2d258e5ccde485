WITH scoped AS ({{settled_activities}})
SELECT {{history_columns}} FROM ({{history_of_scoped}})
