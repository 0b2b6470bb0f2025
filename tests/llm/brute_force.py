"""Pure-Python reference implementations of steps shared by several operators."""

import re
from hashlib import sha256


def tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def summarize_spans(spans, kinds):
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *(sum(span[0] == kind for span in spans) for kind in kinds),
        sha256(serialized_spans.encode()).hexdigest(),
    )
