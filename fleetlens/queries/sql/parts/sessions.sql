-- Distinct captured sessions with their elapsed milliseconds and temporary pages.
SELECT DISTINCT *,
       CASE WHEN year(last_request_start) <> 1900
            THEN coalesce(abs(elapsed_ms), greatest(date_sub('second', last_request_start, captured_at), 0) * 1000) END
                AS shown_ms,
       list_sum([t.user_alloc + t.internal_alloc - t.user_dealloc - t.internal_dealloc FOR t IN task_space])::BIGINT
           AS temp_pages
FROM session_captures
