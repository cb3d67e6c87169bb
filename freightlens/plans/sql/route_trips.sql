SELECT {{trip_list}} FROM ({{trip_view}}) tv WHERE route = {{busiest_route}}
