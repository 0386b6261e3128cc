-- An expression over `predicted_conversion_probability`.
['LOW', 'MEDIUM', 'HIGH'][1 + len(list_filter(
    [0.4, 0.7]::DOUBLE[], lambda bound: predicted_conversion_probability >= bound))]
