{{trip_view}}
