"""Pure-Python reference implementation of connected components."""


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
