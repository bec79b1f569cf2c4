SELECT row_id, listed_at,
    CASE WHEN listed_at IS NOT NULL THEN 'parsed' WHEN listing_creation_date IS NULL THEN 'missing' ELSE 'invalid' END
        AS outcome
FROM loans
