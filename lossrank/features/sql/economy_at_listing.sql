SELECT row_id, listed_at, release_id, quarter_start, unemployment_rate, house_price_change
FROM cohort LEFT JOIN region_economy
    ON region_economy.borrower_region = cohort.borrower_region AND epoch_us(published_at) <= epoch_us(listed_at)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY quarter_start DESC, published_at DESC, release_id DESC) = 1
