SELECT (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (
           ORDER BY entered_at NULLS LAST, reference_month, municipality_id, person_id,
                    payroll_month, amount) AS payment_id,
       * EXCLUDE (entered_at)
FROM new_payments WHERE COLUMNS(* EXCLUDE (entered_at)) IS NOT NULL
