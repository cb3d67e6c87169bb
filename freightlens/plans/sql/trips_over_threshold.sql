SELECT {{trip_list}} FROM ({{trip_view}}) tv WHERE time_deviation > 30
