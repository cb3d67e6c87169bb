SELECT * FROM ({{location_members}}) m
