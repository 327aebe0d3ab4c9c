-- What the archives must hold, worked out from the pages without writing any.
WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
  FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Every ten hexadecimal digits make eight of base 32.
       array_to_string([
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(digest, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) % 32]
         FOR n IN range(32)], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
