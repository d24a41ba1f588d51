-- Keys with mentions_wildfire or evacuation_notice true, each once.
SELECT original_index FROM segments WHERE mentions_wildfire
UNION
SELECT original_index FROM segments WHERE evacuation_notice
