-- One device listing per device, browser and version.
SELECT * FROM devices
QUALIFY row_number() OVER (PARTITION BY device_id, browser_type, browser_version_major,
                                        browser_version_minor, browser_version_patch
                           ORDER BY device_type ASC NULLS LAST, os_type ASC NULLS LAST) = 1
