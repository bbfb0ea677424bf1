"""Domain-agnostic DataFrame operators: rules, ranking, graphs, search and forecasting."""
