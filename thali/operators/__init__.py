"""DataFrame operators: cleaning, profiling, star modelling, KPIs and reports."""
