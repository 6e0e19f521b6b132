"""Reference implementations of column profiling and connected components over the stored tables."""

from collections import defaultdict

from tests.brute_force.tables import expects, group_by_key, index_by_key


def find_connected_components(links_by_node):
    """Yield the nodes of each connected component, treating nodes that share a link as adjacent."""
    nodes_by_link = defaultdict(list)
    for node, links in links_by_node.items():
        for link in links:
            nodes_by_link[link].append(node)
    unvisited = set(links_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            for link in links_by_node[node]:
                neighbors = unvisited.intersection(nodes_by_link.pop(link, []))
                unvisited -= neighbors
                component += neighbors
        yield component


@expects
def purchase_groups(tables):
    links = {
        order["order_id"]: [
            (name, order[name])
            for name in ("pack_id", "shipping_id")
            if order[name] is not None
        ]
        for order in tables.stored_orders
    }
    for order_ids in find_connected_components(links):
        purchase = {"purchase_id": min(order_ids), "purchase_size": len(order_ids)}
        yield from ({"order_id": order_id, **purchase} for order_id in order_ids)


@expects
def product_families(tables):
    orders = index_by_key(tables.stored_orders, "order_id")
    latest_items = index_by_key(
        tables.stored_items, "order_id", "item_id", "variation_id"
    ).values()
    lines = [
        orders[line["order_id"]] | line
        for line in latest_items
        if line["order_id"] in orders
    ]
    listings = group_by_key(lines, "seller_id", "item_id")
    links = {
        listing: [(line["seller_id"], line["sku"]) for line in rows if line["sku"]]
        for listing, rows in listings.items()
    }
    for members in find_connected_components(links):
        family = {
            "family_item_id": min(members)[1],
            "family_size": len(members),
            "family_units": sum(
                line["quantity"] for member in members for line in listings[member]
            ),
        }
        yield from (listings[member][0] | family for member in members)


@expects
def stored_table_profile(tables):
    for table_name in ("stored_orders", "stored_items", "stored_sellers"):
        rows = getattr(tables, table_name)
        for field in tables.schema(table_name):
            values = [row[field.name] for row in rows if row[field.name] is not None]
            is_string = field.type == "string"
            yield {
                "table_name": table_name,
                "column_name": field.name,
                "row_count": len(rows),
                "null_count": len(rows) - len(values),
                "distinct_count": len(set(values)),
                "empty_count": values.count("") if is_string else None,
                "max_length": (
                    max(map(len, values), default=None) if is_string else None
                ),
            }
