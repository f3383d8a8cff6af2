-- The payments owed for 2024, with their municipality.
SELECT * FROM payments JOIN municipalities USING (municipality_id)
WHERE year(reference_month) = 2024
