-- Text with & < > " ' escaped for a web page.
SELECT original_index,
       replace(replace(replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS escaped
FROM segments
