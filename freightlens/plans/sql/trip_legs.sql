{{trip_legs}}
