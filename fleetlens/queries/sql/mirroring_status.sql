SELECT server, database_id, database_name, mirroring.mirror_role, mirroring.mirror_state,
       mirroring.partner, mirroring.partner_instance, mirroring.safety_level
FROM server_databases WHERE mirroring.mirroring_id IS NOT NULL
