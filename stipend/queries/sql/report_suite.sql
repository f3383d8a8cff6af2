WITH totals(report, row_count, control) AS (
    SELECT 'payment_history', count(*), sum(amount)::DECIMAL(30, 2)
    FROM $payment_history UNION ALL
    SELECT 'state_concentration', count(*), sum(total_amount)::DECIMAL(30, 2)
    FROM $state_concentration UNION ALL
    SELECT 'city_vs_state_trend', count(*), sum(city_persons)::DECIMAL(30, 2)
    FROM $city_vs_state_trend UNION ALL
    SELECT 'continuous_dependency', count(*), sum(continuous_persons)::DECIMAL(30, 2)
    FROM $continuous_dependency UNION ALL
    SELECT 'payment_outliers', count(*), sum(amount)::DECIMAL(30, 2)
    FROM $payment_outliers UNION ALL
    SELECT 'high_spend_municipalities', count(*), sum(total_amount)::DECIMAL(30, 2)
    FROM $high_spend_municipalities UNION ALL
    SELECT 'capital_vs_interior', count(*), sum(total_amount)::DECIMAL(30, 2)
    FROM $capital_vs_interior UNION ALL
    SELECT 'beneficiary_change', count(*), sum(person_change)::DECIMAL(30, 2)
    FROM $beneficiary_change UNION ALL
    SELECT 'median_beneficiaries', count(*), sum(median_persons)::DECIMAL(30, 2)
    FROM $median_beneficiaries UNION ALL
    SELECT 'top_municipalities', count(*), sum(ranking)::DECIMAL(30, 2)
    FROM $top_municipalities UNION ALL
    SELECT 'value_band_split', count(*), sum(high_payments)::DECIMAL(30, 2)
    FROM $value_band_split UNION ALL
    SELECT 'state_amount_profile', count(*), sum(max_amount)::DECIMAL(30, 2)
    FROM $state_amount_profile
)
SELECT report, row_count, coalesce(control, 0)::DECIMAL(30, 2) AS control_total FROM totals
