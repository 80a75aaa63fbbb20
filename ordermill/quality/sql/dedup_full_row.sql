SELECT DISTINCT * EXCLUDE (index) FROM parsed_geoloc
