SELECT state, median(beneficiary_count)::DOUBLE AS median_persons FROM $add_counter
WHERE state <> 'DF' GROUP BY state ORDER BY median_persons DESC, state
