-- uses: winning_visits, cleaned_texts
SELECT qualified_name, nullif(d.clean, '') AS description, nullif(d.raw, '') AS user_description,
    nullif(n.clean, '') AS notes, nullif(l.clean, '') AS limitations
FROM winning_visits v
LEFT JOIN cleaned_texts d ON d.raw = if(excerpt <> '', excerpt, v.notes)
LEFT JOIN cleaned_texts n ON n.raw = v.notes
LEFT JOIN cleaned_texts l ON l.raw = v.limitations
