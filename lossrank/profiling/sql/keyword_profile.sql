SELECT * FROM (
    SELECT unnest(['status', 'loss', 'principal', 'outstanding', 'balance', 'delinq', 'charge', 'recovery', 'closed',
        'date']) AS keyword, *
    FROM fill_rates
)
WHERE contains(lower(column_name), keyword)
