{{cleaned_feed}}
