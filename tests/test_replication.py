from fleetlens.operators import replication
from tests.fleet import NOW, values


def test_null_primary_does_not_exclude_read_intent_databases(fleet):
    def make_server(name, primary):
        replica = {
            "replica_id": "r",
            "group_id": "g",
            "replica_server": name,
            "secondary_connections": "READ_ONLY",
        }
        return {
            "server": name,
            "replicas": [replica],
            "ag_groups": [{"group_id": "other", "primary_replica": primary}],
        }

    databases_df = fleet(
        "server_databases", {"replica_id": "r"}, {"server": "b", "replica_id": "r"}
    )
    servers_df = fleet("fleet_servers", make_server("a", None), make_server("b", "b"))
    assert values(
        replication.read_intent_databases(databases_df, servers_df), "server"
    ) == ["a"]


def test_secondaries_join_only_to_their_configured_primary(fleet):
    def make_secondary(server, primary="a", **monitor_fields):
        return {
            "server": server,
            "database_name": "SALES",
            "ls_monitor": {"primary_server": primary, **monitor_fields},
        }

    databases_df = fleet(
        "server_databases",
        {"ls_primary": {}},
        make_secondary("b", last_restored_at=NOW, latency_minutes=60),
        make_secondary("c", last_restored_at=NOW, latency_minutes=61),
        make_secondary("d"),
        make_secondary("e", primary="elsewhere"),
    )
    assert values(
        replication.log_shipping_status(databases_df), "secondary_server", "status"
    ) == [
        ("b", "Healthy"),
        ("c", "Restore Lagging (>60 mins)"),
        ("d", "Restore Not Happening"),
    ]


def test_clusters_span_replication_types_and_unlisted_servers(fleet):
    servers_df = fleet(
        "fleet_servers",
        {"server": "d", "replicas": [{"replica_server": "c"}, {}]},
        {"server": "solo"},
    )
    databases_df = fleet(
        "server_databases",
        {
            "server": "b",
            "ls_monitor": {"primary_server": "c"},
            "mirroring": {"mirroring_id": "m", "partner_instance": "a"},
        },
        {"server": "solo", "mirroring": {"partner_instance": "a"}},
    )
    clusters_df = replication.replication_clusters(servers_df, databases_df)
    assert values(clusters_df, *clusters_df.columns) == [
        ("a", "a", 4, False),
        ("b", "a", 4, False),
        ("c", "a", 4, False),
        ("d", "a", 4, True),
        ("solo", "solo", 1, True),
    ]
