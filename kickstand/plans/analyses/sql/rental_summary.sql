WITH
    bookings AS (FROM fact_rental),
    branches AS (FROM dim_branch),
    provinces AS (FROM dim_province),
    days AS (FROM dim_calendar)
{{summary_of_bookings}}
