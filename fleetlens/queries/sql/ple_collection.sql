SELECT server, captured_at, 'Page life expectancy' AS counter_name, ple FROM ${parts/polls} WHERE lists_ple
