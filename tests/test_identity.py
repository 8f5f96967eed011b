"""Identity resolution on made-up directories with known groups."""


from ledgerlens.operators.identity import connected_components, resolve_identities


def directory(spark, rows):
    return spark.createDataFrame(rows, "name string, location string, contact_person string, "
                                       "phone_number string, email string")


def test_links_through_names_phones_and_emails(spark):
    # Made-up customers: A and B share a phone, B and C share an e-mail, D stands alone,
    # "acme  market" differs from "Acme Market" only in case and spacing.
    rows = [
        ("Acme Market", "", "", "555-0100", ""),
        ("Bolt Foods", "", "", "(555) 0100", "orders@bolt.example"),
        ("Cora Cafe", "", "", "", "ORDERS@bolt.example"),
        ("Dune Deli", "", "", "555-0999", ""),
        ("acme  market", "", "", "", ""),
        ("Dune Deli", "", "", "", ""),
    ]
    got = {r.name: (r.identity, r.names_in_identity, r.rows_in_identity)
           for r in resolve_identities(directory(spark, rows)).collect()}
    assert got == {
        "Acme Market": ("Acme Market", 4, 4), "Bolt Foods": ("Acme Market", 4, 4),
        "Cora Cafe": ("Acme Market", 4, 4), "acme  market": ("Acme Market", 4, 4),
        "Dune Deli": ("Dune Deli", 1, 2),
    }


def test_long_chain_converges(spark):
    n = 300
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "u string, v string")
    comp = connected_components(edges)
    assert comp.select("root").distinct().collect()[0].root == "n0000"
    assert comp.count() == n + 1


def test_two_components(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("y", "x"), ("z", "y"), ("z", "c2")],
                                  "u string, v string")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert {roots[k] for k in "abc"} == {"a"}
    assert {roots[k] for k in ("x", "y", "z", "c2")} == {"c2"}
