-- The winning delivered line of each municipality and day, and how many valid lines it has.
SELECT *, count(*) OVER (PARTITION BY municipality, day) AS versions
FROM delivered_lines
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY municipality, day ORDER BY received_at DESC, file_name DESC, line_no DESC
) = 1
