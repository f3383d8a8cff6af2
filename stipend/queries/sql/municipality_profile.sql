SELECT * EXCLUDE (municipality_id, year) FROM $municipality_profiles_all
WHERE municipality_id = 5403 AND year = 2024
