SELECT server, captured_at, session_id,
       coalesce(list_contains([lower(name) FOR name IN transaction_names], 'implicit_transaction'), false)
           AS is_implicit,
       CASE WHEN isolation_level = 2 AND is_read_committed_snapshot THEN 'Read Committed Snapshot Isolation'
            WHEN isolation_level BETWEEN 0 AND 5
            THEN ['Unspecified', 'Read Uncommitted', 'Read Committed', 'Repeatable Read', 'Serializable',
                'Snapshot'][isolation_level + 1]
            ELSE 'WHAT HAVE YOU DONE?' END AS isolation
FROM ${parts/sessions} LEFT JOIN server_databases USING (server, database_id)
