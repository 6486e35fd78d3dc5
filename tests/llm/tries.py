"""Pure-Python reference implementation of the conversation trie."""

import hashlib
from collections import defaultdict


def reference_trie_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return the expected `trie_report` rows for lists of (role, text), in ascending order."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].add(node)

    leaf_counts, saved_bytes, rows = {}, {}, []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_nodes = conv_ids_by_node[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        turn_bytes = len(node[-1][1].encode()) if node else 0
        saved_bytes[node] = (len(conv_ids) - 1) * turn_bytes + sum(
            saved_bytes[child] for child in child_nodes
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = conv_ids_by_node[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        metrics = len(conv_ids), len(child_nodes), leaf_counts[node], saved_bytes[node]
        rows.append((conv_ids[0], len(node), parent, *metrics, digest))
    return sorted(rows, key=lambda row: row[:2])
