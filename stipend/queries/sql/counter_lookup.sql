SELECT municipality_name, beneficiary_count FROM $add_counter WHERE municipality_id = 5403
