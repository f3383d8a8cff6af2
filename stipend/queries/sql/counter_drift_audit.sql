SELECT * FROM (
    SELECT municipality_id, count_before + credited.beneficiary_count AS kept_count,
           recount.beneficiary_count AS true_count, true_count - kept_count AS drift
    FROM $count_first_payments recount JOIN $count_new_persons credited USING (municipality_id)
) WHERE drift <> 0
