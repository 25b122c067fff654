-- Turns the relation before it, whose columns are all text, into one row per cell.
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
