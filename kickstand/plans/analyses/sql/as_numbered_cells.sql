-- Turns the relation before it, row_no and columns of text, into one row per cell.
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
