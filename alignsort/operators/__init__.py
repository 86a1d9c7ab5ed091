"""DataFrame-in, DataFrame-out building blocks: lines, dictionaries, rules, layouts, orders."""
