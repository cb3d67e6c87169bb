SELECT full_date, {{date_attributes}} FROM ({{new_date_members}}) d
