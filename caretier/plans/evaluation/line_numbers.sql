-- Every scorer line with the list of the numbers on it.
SELECT *, regexp_extract_all(output_line, '[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?') AS numbers
FROM score_output
