WITH entries AS (
    SELECT DISTINCT
        order_id, changed_at, change_id, if(change_type = 'delete', 'deleted', order_status) status
    FROM order_changes
), marked AS (
    SELECT *, [status] IS DISTINCT FROM lag([status]) OVER in_sequence AS starts_run
    FROM entries WINDOW in_sequence AS (PARTITION BY order_id ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, (count(*) FILTER (starts_run) OVER in_sequence)::INT AS version_no
    FROM marked WINDOW in_sequence AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT
    order_id,
    version_no,
    status AS order_status,
    min(changed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
    count(*) AS change_count,
    valid_to IS NULL AS is_current
FROM numbered GROUP BY order_id, version_no, status
