"""Schema definitions for all exports. Timestamps are UTC; every ID except `row_id` is scoped to a server."""

from __future__ import annotations

# Optional partition column of an export: the date of each row's event time.
ROW_DATE = "row_date"

# Per-export filters for rows where each capture is a full snapshot of a server, so reports need only the latest.
SNAPSHOT_ROWS = {
    "storage_snapshots": "true",
    "session_captures": "true",
    "log_lines": "log_name = 'drive'",
    "admin_log": "kind = 'task'",
}

PLAN_STATISTICS = tuple(
    f"{stat}_{metric}"
    for metric in (
        "dop",
        "grant_kb",
        "used_grant_kb",
        "ideal_grant_kb",
        "reserved_threads",
        "used_threads",
    )
    for stat in ("last", "min", "max")
)

SCHEMAS = {
    "fleet_servers": """
        server string, client string, version string, edition string, product_level string, utc_offset_min int,
        services array<struct<service_name string, status string, last_startup timestamp_ntz>>,
        agent_starts array<timestamp_ntz>,
        workload_groups array<struct<group_id int, pool_id int, name string>>,
        pools array<struct<pool_id int, name string>>,
        ag_groups array<struct<group_id string, name string, primary_replica string>>,
        replicas array<struct<
            replica_id string, group_id string, replica_server string,
            availability_mode string, failover_mode string, secondary_connections string>>
    """,
    "server_databases": """
        server string, database_id bigint, database_name string, state string,
        is_read_committed_snapshot boolean, replica_id string,
        replica_states array<struct<
            replica_id string, is_primary boolean, sync_state string, sync_health string, suspend_reason string,
            send_queue_kb bigint, send_rate bigint, redo_queue_kb bigint, redo_rate bigint, lag_seconds bigint>>,
        mirroring struct<
            mirroring_id string, mirror_role string, mirror_state string,
            partner string, partner_instance string, safety_level string>,
        ls_primary struct<
            backup_directory string, backup_share string, last_backup_file string,
            last_backup_at timestamp_ntz, is_compressed boolean>,
        ls_monitor struct<
            primary_server string, last_copied_file string, last_copied_at timestamp_ntz,
            last_restored_file string, last_restored_at timestamp_ntz, latency_minutes int>,
        cat_schemas array<struct<schema_id int, name string>>,
        cat_types array<struct<type_id int, name string>>,
        cat_tables array<struct<object_id int, schema_id int, name string>>,
        cat_columns array<struct<object_id int, column_id int, name string, type_id int>>
    """,
    "wait_stats": """
        server string, captured_at timestamp_ntz, wait_type string, wait_ms bigint, signal_ms bigint, tasks bigint
    """,
    "host_polls": """
        server string, captured_at timestamp_ntz, received_at timestamp_ntz,
        ping_ok boolean, port_ok boolean, engine_cpu int, other_cpu int,
        counters array<struct<object_name string, counter_name string, counter_value bigint>>
    """,
    "session_captures": """
        server string, captured_at timestamp_ntz, session_id bigint, is_collector boolean, status string,
        host_name string, login_name string, nt_domain string, nt_user_name string, program_name string,
        client_interface_name string, login_time timestamp_ntz, last_request_start timestamp_ntz,
        session_cpu_ms bigint, session_logical_reads bigint, session_physical_reads bigint,
        session_page_writes bigint, memory_usage int, isolation_level int, workload_group int,

        database_id bigint, request_status string, command string, start_time timestamp_ntz,
        elapsed_ms bigint, remaining_ms bigint, percent_complete double, blocking_session_id bigint,
        wait_resource string, open_transactions int, cpu_ms bigint, logical_reads bigint,
        physical_reads bigint, page_writes bigint, deadlock_priority int,
        sql_handle binary, plan_handle binary, query_hash binary, start_offset int, end_offset int,

        blocked_by bigint, process_database_id bigint, last_batch timestamp_ntz, process_open_transactions int,
        process_sql_handle binary, last_wait_type string, wait_ms bigint, physical_io bigint,

        waiting_tasks array<struct<wait_type string, wait_ms bigint>>,
        session_waits array<struct<wait_type string, wait_ms bigint>>,
        task_space array<struct<
            user_alloc bigint, user_dealloc bigint, internal_alloc bigint, internal_dealloc bigint>>,
        transaction_names array<string>,
        memory_grant struct<
            semaphore_id int, pool_id int, query_cost double, dop int,
            request_time timestamp_ntz, grant_time timestamp_ntz,
            requested_kb bigint, granted_kb bigint, required_kb bigint, used_kb bigint, ideal_kb bigint,
            is_small boolean, timeout_sec int, wait_order int, wait_ms bigint, is_next_candidate boolean>,
        semaphores array<struct<
            semaphore_id int, pool_id int, target_kb bigint, max_target_kb bigint, total_kb bigint,
            available_kb bigint, granted_kb bigint, used_kb bigint, grantees int, waiters int,
            timeouts bigint, forced_grants bigint>>,
        input_buffer string, live_plan_xml string
    """,
    "plan_cache": f"""
        server string, sql_handle binary, batch_text string,
        plans array<struct<plan_handle binary, plan_xml string>>,
        query_stats array<struct<
            plan_handle binary, start_offset int, end_offset int,
            {", ".join(f"{name} bigint" for name in PLAN_STATISTICS)}>>
    """,
    "slow_queries": """
        row_id bigint, server string, kind string, logged_at timestamp_ntz, start_time timestamp_ntz,
        session_id bigint, login_name string, program_name string, database_name string, sql_text string,
        wait_type string, elapsed string, blocked_count int
    """,
    "log_lines": """
        server string, log_name string, captured_at timestamp_ntz, line_no bigint,
        logged_at timestamp_ntz, process_info string, line_text string
    """,
    "agent_jobs": """
        server string, job_id binary, job_name string, job_owner string, category string,
        is_enabled boolean, is_deleted boolean,
        steps array<struct<step_no int, step_name string>>,
        activity array<struct<captured_at timestamp_ntz, started_at timestamp_ntz, stopped_at timestamp_ntz>>
    """,
    "job_history": """
        row_id bigint, server string, job_id binary, step_no int, run_status int,
        run_date int, run_time int, run_duration int, message string
    """,
    "storage_snapshots": """
        server string, captured_at timestamp_ntz, database_id bigint, database_name string, size_mb decimal(18,2),
        db_files array<struct<
            file_id int, file_name string, physical_name string, file_type int, size_pages bigint,
            used_pages bigint, growth bigint, is_percent_growth boolean, max_size_pages bigint,
            mount_point string, total_bytes bigint, available_bytes bigint>>,
        table_sizes array<struct<schema_name string, table_name string, row_count bigint, size_mb decimal(18,2)>>
    """,
    "admin_log": """
        row_id bigint, server string, kind string, captured_at timestamp_ntz, database_name string,
        op_type string, started_at timestamp_ntz, ended_at timestamp_ntz, compressed_bytes bigint,
        media_set_id bigint, task_id bigint, percent_complete int, duration_mins int, lifecycle string,
        last_updated timestamp_ntz, source_table string, target_table string, filter_text string, row_count bigint
    """,
}

# Columns that older server versions cannot export. They are read as null when missing from a file.
OPTIONAL_COLUMNS = {
    "session_captures": {"session_waits", "input_buffer", "live_plan_xml"},
    "plan_cache": {"query_stats"},
}
