"""Query plans: silver build, metric views, analyses, monitoring and refresh jobs."""
