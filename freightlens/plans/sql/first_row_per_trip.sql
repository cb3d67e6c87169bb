{{first_rows}}
