"""Plans: the marts, dashboard reports, loads and layer builds."""
