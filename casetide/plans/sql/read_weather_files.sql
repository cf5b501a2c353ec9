SELECT municipality, day,
    unnest(map_keys(measured)) AS measure, unnest(map_values(measured)) AS value, file_name
FROM delivered_winners
