WITH {{parsed_deliveries}}
FROM data_line WHERE reason IS NOT NULL
