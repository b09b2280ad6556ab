WITH typed AS (
    SELECT review_id, order_id, review_comment_title, review_comment_message, source_file,
        TRY_CAST(regexp_extract(trim(COLUMNS('review_score'), ' '),
            '^-?\d{1,9}(\.\d{1,6})?$') AS DECIMAL(15, 6)),
        TRY_CAST(regexp_extract(trim(COLUMNS('^review_(creation_date|answer_timestamp)$'), ' '),
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP)
    FROM raw_reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
)
SELECT review_id, order_id, round(typed.review_score)::INT AS review_score,
    ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][2 + sign(round(typed.review_score) - 3)]
        AS sentiment_category,
    coalesce(replace(review_comment_message, ' ', '') <> '', false) AS has_comment,
    review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp,
    date_diff('hour', date_trunc('hour', review_creation_date),
        date_trunc('hour', review_answer_timestamp)) AS response_time_hours,
    source_file
FROM typed
