WITH scoped AS (
    SELECT * REPLACE (
        translate(rtrim(evento, ' '), 'acdept', 'ACDEPT') IN ('$CT', '$EP', 'AEDP') AS is_sub
    )
    FROM ({{settled_activities}})
)
SELECT {{history_columns}} FROM ({{history_of_scoped}})
