"""Models, marts, reports and refresh jobs built from the raw tables."""
