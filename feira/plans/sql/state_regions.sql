SELECT unnest(string_split(states, ' ')) AS state, region
FROM (
    VALUES ('Sudeste', 'SP RJ MG ES'),
           ('Sur', 'PR SC RS'),
           ('Nordeste', 'BA SE AL PE PB RN CE PI MA'),
           ('Centro-Oeste', 'GO MT MS DF'),
           ('Norte', 'AM RR AP PA TO RO AC')
) AS regions (region, states)
