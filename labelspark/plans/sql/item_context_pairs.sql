-- The shown context columns as ordered (name, value-as-text) pairs.
SELECT original_index,
       [{'name': 'station', 'value': station},
        {'name': 'datetime', 'value': strftime(datetime, '%Y-%m-%d %H:%M:%S')},
        {'name': 'program_origin', 'value': program_origin}] AS context
FROM segments
