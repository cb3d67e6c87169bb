SELECT c.*, {{reject_reason}} AS reason FROM ({{cleaned_feed}}) c
