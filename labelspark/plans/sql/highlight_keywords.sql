-- Raw text with the configured keywords wrapped in a colored bold span.
SELECT original_index, regexp_replace(text, '(?i)(fire|smoke|evacuat|burn|flame|ash|blaze|Red Flag|acre|Évac)', '<span style="color: #ffb347; font-weight: bold;">\0</span>', 'g') AS highlighted FROM segments
