-- One row per raw enrolment and text column.
SELECT column_name, raw_value
FROM enrolments UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (recorded_at))))
