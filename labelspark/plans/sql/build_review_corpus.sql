-- Cleaned, escaped and highlighted text with the context columns.
SELECT original_index,
       regexp_replace(replace(replace(replace(replace(replace(trim(regexp_replace(coalesce(text, ''), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')),
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '(?i)(fire|smoke|evacuat|burn|flame|ash|blaze|Red Flag|acre|Évac)', '<span style="color: #ffb347; font-weight: bold;">\0</span>', 'g') AS review_html,
       station, program_origin, datetime
FROM segments
