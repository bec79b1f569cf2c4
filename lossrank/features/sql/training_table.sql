SELECT row_id, side, y_pd, principal_borrowed, loan_original_amount, term_months, borrower_rate, risk_grade,
    listing_category, borrower_region, affinity_group, occupation, employment_status, employment_months, is_homeowner,
    income_verified, monthly_income, debt_to_income, credit_score, first_credit_date, open_credit_lines,
    recent_inquiries, revolving_balance, card_utilization, cashflow_score
FROM split
